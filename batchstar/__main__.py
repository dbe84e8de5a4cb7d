"""Entry point for `python -m batchstar` and `spark-submit`."""

from batchstar.cli import main

if __name__ == "__main__":
    main()
