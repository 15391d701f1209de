"""DataFrame -> DataFrame building blocks of the study."""
