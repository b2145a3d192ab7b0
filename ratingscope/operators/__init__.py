"""DataFrame -> DataFrame operators of the ratings study."""
