"""Entry point for `python -m stayline` and for `spark-submit`."""

from stayline.cli import main

if __name__ == "__main__":
    main()
