"""The entry point for ``python -m donorlens`` and for ``spark-submit``."""

from donorlens.cli import main

if __name__ == "__main__":
    main()
