"""Generic DataFrame operators, independent of the air quality domain."""
