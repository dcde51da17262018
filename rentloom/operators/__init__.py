"""Generic DataFrame operators that Spark lacks. They tolerate skew: no key's rows have to fit in a single task."""
