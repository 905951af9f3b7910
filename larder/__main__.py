"""CLI entry point. Run as ``python -m larder``, or pass this file to ``spark-submit``."""

from larder.cli import main

if __name__ == "__main__":
    main()
