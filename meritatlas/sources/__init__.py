"""Read inputs and publish outputs on any file system supported by Spark."""
