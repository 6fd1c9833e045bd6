"""Business contact updates from domain verification results."""
