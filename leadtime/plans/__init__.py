"""The jobs a data team runs: preparation, exploration, profiling and monitoring."""
