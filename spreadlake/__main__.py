"""Run the CLI with `python -m spreadlake` or by passing this file to spark-submit."""

from spreadlake.cli import main

if __name__ == "__main__":
    main()
