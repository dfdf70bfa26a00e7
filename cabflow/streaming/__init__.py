"""Trip messages: encoding, decoding, stream sources and sinks, stateful operators."""
