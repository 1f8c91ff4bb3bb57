"""Entry point for ``python -m eventloom`` and ``spark-submit``."""

from eventloom.cli import main

if __name__ == "__main__":
    main()
