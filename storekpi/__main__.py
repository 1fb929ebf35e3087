"""CLI entry point for `python -m storekpi` and `spark-submit`."""

from storekpi.cli import main

if __name__ == "__main__":
    main()
