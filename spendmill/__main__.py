"""Entry point for `python -m spendmill` and `spark-submit`."""

from spendmill.cli import main

if __name__ == "__main__":
    main()
