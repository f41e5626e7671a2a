"""CLI entry point. Run `python -m claimcloak` or pass this file to `spark-submit`."""

import sys

from claimcloak.cli import main

if __name__ == "__main__":
    sys.exit(main())
