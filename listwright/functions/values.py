"""Placeholder values, formats and valid ranges for contact data."""

from datetime import date

# Placeholders that source systems write for missing values.
EPOCH = date(1970, 1, 1)
INT_MAX = 2147483647
INT_MIN = -2147483648
OVERFLOW_NUMBERS = (INT_MAX, INT_MIN)
PLACEHOLDER_REVENUE = 1
ZERO_PHONE = "0000000000"
OVERFLOW_PHONE = "2147483647"
PLACEHOLDER_PHONES = (ZERO_PHONE, OVERFLOW_PHONE)
ZERO_ZIP = "00000"
PLACEHOLDER_TEXTS = (ZERO_PHONE, ZERO_ZIP, OVERFLOW_PHONE)
FILLER_EMAIL = "noemail@signup.example"
NULL_TOKENS = ("-", "NA", "null", "NULL")
# Headers in the profile vendor's files that differ from the column names.
PROFILE_HEADERS = {"phone_number": "PHONE", "net_worth_segment": "NET_WORTH"}

# Regex patterns that must match the entire value.
DIGITS = "[0-9]+"
PHONE_FORMAT = "[0-9]{10}"
ZIP_FORMAT = "[0-9]{5}"
SIC_FORMAT = "[0-9]{4}"
STATE_FORMAT = "[A-Z]{2}"
EMAIL_FORMAT = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"
PUNCTUATED_PHONE_PATTERN = "[ ()+.-]*+(?:[0-9][ ()+.-]*+){10,11}"
URL_PATTERN = r"(?is)(?:https?://|www\.).*"

# Hex artifacts left by a corrupted export, matched anywhere in a value.
HEX_ARTIFACT_PATTERN = r"(?:0x|\\x)[0-9A-Fa-f]{2}"

# Inclusive bounds for valid values.
LATITUDE_RANGE = (-90, 90)
LONGITUDE_RANGE = (-180, 180)
COORDINATE_BOUNDS = {"latitude": LATITUDE_RANGE, "longitude": LONGITUDE_RANGE}
MAX_REVENUE = 10**12
MAX_EMPLOYEES = 10**6

# Standard demographic codes.
GENDERS = ("F", "M")
TENURES = ("O", "R")

# Result codes of the mail server check in `mxcheck`.
MX_DELIVERABLE = 1
MX_DOUBTFUL = 6

# Labels for the catch-all and total rows in reports.
UNKNOWN = "unknown"
ALL = "all"
