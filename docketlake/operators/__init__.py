"""Generic DataFrame operators, independent of the court and governance domains."""
