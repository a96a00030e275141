"""DataFrame -> DataFrame operators over the snapshot feed."""
