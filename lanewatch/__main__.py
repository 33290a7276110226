"""CLI entry point. Run `python -m lanewatch`, or pass this file to `spark-submit`."""

from lanewatch.cli import main

if __name__ == "__main__":
    main()
