"""Entry point for ``python -m aidloom`` and spark-submit."""

from aidloom.cli import main

if __name__ == "__main__":
    main()
