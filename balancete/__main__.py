"""Entry point for `python -m balancete` and for spark-submit."""

import sys

from balancete.cli import main

if __name__ == "__main__":
    sys.exit(main())
