"""CLI entry point for ``python -m kerbstone`` and ``spark-submit``."""

from kerbstone.cli import main

if __name__ == "__main__":
    main()
