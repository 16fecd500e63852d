"""Entry point for ``python -m rideshed`` and for ``spark-submit``."""

from rideshed.cli import main

if __name__ == "__main__":
    main()
