"""CLI entry point for `python -m starcast` and `spark-submit starcast/__main__.py`."""

from starcast.cli import main

if __name__ == "__main__":
    main()
