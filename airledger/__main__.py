"""Command-line entry point."""

from airledger.cli import main

if __name__ == "__main__":
    main()
