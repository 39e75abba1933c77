"""CLI entry point for `python -m gapledger` and `spark-submit`."""

from gapledger.cli import main

if __name__ == "__main__":
    main()
