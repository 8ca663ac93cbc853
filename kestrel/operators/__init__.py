"""DataFrame -> DataFrame operators. Stateless ones accept batch and streaming input."""
