"""Feed readers, response decoders and warehouse sinks."""
