"""Graph analytics on adjacency lists (``node_id, neighbors``) and edge tables (``src, dst``)."""
