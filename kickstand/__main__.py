"""CLI entry point for `python -m kickstand` and `spark-submit`."""

from kickstand.cli import main

if __name__ == "__main__":
    main()
