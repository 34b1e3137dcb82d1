"""Distributed DataFrame operators, each designed to handle skew where one hot key holds a third of all rows."""
