"""CLI entry point: `python -m airledger --help`."""

from airledger.cli import main

if __name__ == "__main__":
    main()
