"""Entry point for `python -m fuelcast` and for spark-submit."""

from fuelcast.cli import main

if __name__ == "__main__":
    main()
