"""Entry point for `python -m listwright` and for `spark-submit`."""

from listwright.cli import main

if __name__ == "__main__":
    main()
