"""Typed sources and sinks: table schemas, loaders, request-log bodies, CSV uploads, writers."""
