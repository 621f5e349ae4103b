"""Entry point for ``python -m shelfmark`` and for ``spark-submit``."""

from shelfmark.cli import main

if __name__ == "__main__":
    main()
