"""The entry point for ``python -m rxmart`` and for spark-submit."""

from rxmart.cli import main

if __name__ == "__main__":
    main()
