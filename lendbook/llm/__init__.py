"""Operations of a pipeline that prepares text for training language models.

Each module holds one operator; ``jobs`` applies them to the tables of a folder.
Nothing else in the library imports this package.
"""
