"""CLI entry point for `python -m casario` and `spark-submit`."""

from casario.cli import main

if __name__ == "__main__":
    main()
