"""End-to-end batch jobs. Each takes its inputs and an output location, and publishes its outputs as one release."""
