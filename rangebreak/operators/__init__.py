"""DataFrame -> DataFrame operators of the load, quality, universe, signal, trade and report stages."""
