"""Readers and writers: raw feeds, request bodies, model registry, forecast documents."""
