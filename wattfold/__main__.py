"""Entry point for ``python -m wattfold`` and ``spark-submit``."""

from wattfold.cli import main

if __name__ == "__main__":
    main()
