"""The two fuels that are forecast, and their codes in the training history."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelcast.functions import ColumnOrName, as_column

# Fuel names as they appear in the price files, and their numeric codes.
PETROL, PETROL_CODE = "Benzina", 0
DIESEL, DIESEL_CODE = "Gasolio", 1
FUEL_CODES = (PETROL_CODE, DIESEL_CODE)


def is_main_fuel(fuel: ColumnOrName = "fuel") -> Column:
    """Check for an exact match on petrol or diesel; other spellings are different products."""
    return as_column(fuel).isin(PETROL, DIESEL)


def fuel_code(fuel: ColumnOrName = "fuel") -> Column:
    """Map a main fuel's name to its code."""
    return F.when(as_column(fuel) == PETROL, PETROL_CODE).otherwise(DIESEL_CODE)


def fuel_name(code: ColumnOrName = "fuel_code") -> Column:
    """Map a fuel code to its name."""
    return F.when(as_column(code) == PETROL_CODE, PETROL).otherwise(DIESEL)
