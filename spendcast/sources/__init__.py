"""Reading the input tables and the stored forecast table, and publishing to it."""
