"""Entry point for ``python -m outfall`` and ``spark-submit``."""

from outfall.cli import main

if __name__ == "__main__":
    main()
