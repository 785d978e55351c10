"""Operators for frames: large images stored as tiles of ``frame_id, tile_row, tile_col, gray``.

A frame is too large for one row and is never reassembled. Tiles exchange only aggregates and
boundary data. Rows with the same frame ID and tile position are duplicates and are counted once.
"""
