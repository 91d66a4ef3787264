SELECT iso_a3, name, continent FROM world_shapes WHERE continent IS DISTINCT FROM 'Antarctica'
