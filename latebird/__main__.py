"""CLI entry point for ``python -m latebird`` and ``spark-submit``."""

from latebird.cli import main

if __name__ == "__main__":
    main()
