"""Entry point for ``python -m wattmill`` and ``spark-submit``."""

from wattmill.cli import main

if __name__ == "__main__":
    main()
