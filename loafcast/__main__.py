"""CLI entry point for `python -m loafcast` and `spark-submit`."""

from loafcast.cli import main

if __name__ == "__main__":
    main()
