SELECT * FROM (${history}) WHERE complete AND located
