"""Writers: DataFrames out to folders of files."""
