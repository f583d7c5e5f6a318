"""DataFrame -> DataFrame building blocks of the fund panel jobs."""
