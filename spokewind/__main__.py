"""Entry point for ``python -m spokewind`` and ``spark-submit``."""

from spokewind.cli import main

if __name__ == "__main__":
    main()
