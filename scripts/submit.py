"""Entry point for ``spark-submit``. Pass a command and its options after the script path."""

import sys

from spatewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
