"""The entry point for `python -m viewmart` and for spark-submit."""

from viewmart.cli import main

if __name__ == "__main__":
    main()
