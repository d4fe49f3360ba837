"""Entry point of ``python -m caseline``."""

from caseline.cli import main

if __name__ == "__main__":
    main()
