"""Generic DataFrame operators, independent of the travel domain."""
