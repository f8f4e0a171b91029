from bookloom.cli import main
from bookloom.llm import jobs

main(modules=[jobs])
