SELECT * FROM (${history}) WHERE complete
