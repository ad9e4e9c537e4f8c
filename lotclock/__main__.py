"""CLI entry point: ``python -m lotclock --help``."""

import sys

from lotclock.cli import main

if __name__ == "__main__":
    sys.exit(main())
