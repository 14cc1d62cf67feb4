import re
from pathlib import Path


def test_readme_examples_run(spark, small_dir, output):
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    namespace = {"spark": spark, "tables": small_dir, "output": output}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert len(namespace["sequences"].first().indexes) == 60
    assert namespace["run"].best_epoch and namespace["history"].count()
