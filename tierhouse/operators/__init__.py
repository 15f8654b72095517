"""Generic DataFrame operators, independent of domain concepts such as deliveries and messages."""
