SELECT * FROM known_positions
