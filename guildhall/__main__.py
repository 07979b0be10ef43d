"""CLI entry point. Run ``python -m guildhall`` or pass this file to ``spark-submit``."""

from guildhall.cli import main

if __name__ == "__main__":
    main()
