"""DataFrame transforms: signals, cycles, durations, profiling, models and master data."""
