"""Generic operators that take a DataFrame and return a DataFrame or a small fitted object."""
