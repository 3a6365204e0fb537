"""CLI entry point: run `python -m eventquay`, or pass this file to spark-submit."""

from eventquay.cli import main

if __name__ == "__main__":
    main()
